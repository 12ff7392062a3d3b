"""DataFrame -> DataFrame operators for cases, feed lines and features."""
