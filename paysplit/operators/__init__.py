"""DataFrame -> DataFrame operators over the billing tables."""
