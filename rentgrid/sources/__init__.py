"""Sources and sinks: stored pages, flat extracts, the raw layer, JDBC and published layers."""
