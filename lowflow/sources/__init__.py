"""Sources and sinks: declared-schema scans, landed JSON pages, CSV snapshots, bundles."""
