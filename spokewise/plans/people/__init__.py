"""Person profiles ingested from nested JSON messages."""
