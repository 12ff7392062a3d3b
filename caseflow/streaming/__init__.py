"""The incremental refresh of the case store from landed feed lines."""
