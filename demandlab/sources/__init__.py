"""Raw input readers and table storage, using Parquet on any Hadoop-compatible file system."""
