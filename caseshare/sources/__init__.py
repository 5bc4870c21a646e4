"""Typed readers and writers for the case, census, profile and covariate tables."""
