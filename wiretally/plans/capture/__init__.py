"""Raw packet captures: publishing, sessionization, flow aggregation and port scan detection."""
