"""Sources: staging tables, split planning, incremental capture, CSV backups and bus messages."""
