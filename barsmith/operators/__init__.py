"""DataFrame -> DataFrame operators; they compose through ``DataFrame.transform``."""
