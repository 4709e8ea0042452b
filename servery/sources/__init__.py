"""Sources and sinks: exports, the store, feed and snapshot files, databases and scratch space."""
