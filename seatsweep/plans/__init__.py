"""Jobs that write to a store. Each commits atomically, so it can be stopped and restarted."""
