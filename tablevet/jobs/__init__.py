"""Jobs that read the dataset tables from a folder and run one question end to end."""
