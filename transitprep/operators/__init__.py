"""DataFrame-to-DataFrame operators; none collects to the driver."""
