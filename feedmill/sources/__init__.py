"""Where posts come from and go to: landed tables, the topic, the target and cursor state."""
