"""Jobs that process logs from multiple servers with client-side timestamps."""
