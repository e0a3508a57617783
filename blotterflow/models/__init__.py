"""Model parameters. Their size depends on the number of classes, never on the number of rows."""
