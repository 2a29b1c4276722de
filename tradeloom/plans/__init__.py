"""Multi-step jobs that write, validate and publish their results."""
