"""End-to-end batch jobs. Each reads from the given input paths and owns named tables in an output folder."""
