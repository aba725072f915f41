"""Output sinks: transactional tables, the metrics store, a search index and log folders."""
