"""Ready-to-run jobs over a folder of exported tables; each takes (spark, root)."""
