"""Incremental versions of the analyses: counts kept current as case rows arrive."""
