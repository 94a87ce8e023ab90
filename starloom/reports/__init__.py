"""Star schema reports. Fact rows are counted as stored, and all versions of a dimension member count as one member."""
