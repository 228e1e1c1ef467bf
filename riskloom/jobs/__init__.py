"""End-to-end batch jobs that read from input paths and publish results under an output path."""
