"""Tables maintained from file streams, with results independent of batch size, arrival order and restarts."""
