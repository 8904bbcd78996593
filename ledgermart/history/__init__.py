"""Version history and validity periods of the slowly changing dimensions."""
