"""DataFrame -> DataFrame operators over messages, bronze, silver and gold."""
