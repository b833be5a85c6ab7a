"""Jobs that read stored tables, validate data and publish outputs. Each returns its main result."""
