"""CSV ingestion: validate uploads, parse typed rows and quarantine lines from rejected files."""
