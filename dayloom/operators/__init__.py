"""DataFrame -> DataFrame operators; each is a lazy plan fragment."""
