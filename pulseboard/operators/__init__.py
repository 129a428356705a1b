"""DataFrame -> DataFrame operators of the usage analytics job."""
