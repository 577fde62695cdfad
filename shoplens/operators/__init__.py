"""Reports as ``DataFrame -> DataFrame`` functions over the source tables."""
