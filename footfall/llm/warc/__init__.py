"""Web archive (WARC 1.1) support: record serialization, a Spark data source and page archiving."""
