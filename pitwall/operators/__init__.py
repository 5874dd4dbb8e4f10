"""DataFrame-to-DataFrame operators: current rows, flattening, staging, core, reports."""
