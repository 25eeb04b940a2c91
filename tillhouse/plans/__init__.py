"""Multi-step jobs that operate on storage paths, run from a scheduler or the command line."""
