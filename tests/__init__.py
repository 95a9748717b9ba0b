"""Library tests. TEST_DATA_DIR points to the directory containing the sample datasets."""
