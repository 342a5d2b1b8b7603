"""DataFrame-to-DataFrame operators: trips, flows, analytics, sketches, graphs, models,
arrivals, notifications, queue messages, landed files and key-value tables."""
