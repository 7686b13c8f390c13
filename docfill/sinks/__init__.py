"""Document sinks: stored collections, bulk-request files and live search clusters."""
