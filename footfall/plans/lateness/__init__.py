"""Plans for measuring the impact of late data on windowed results and tuning allowed lateness."""
