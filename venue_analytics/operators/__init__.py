"""``DataFrame -> DataFrame`` steps the queries are built from."""
