"""Name count aggregations over streams of name lists."""
