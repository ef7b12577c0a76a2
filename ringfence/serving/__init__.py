"""Request serving from an index, with supporting tools: client, access probes and releases."""
