"""Social posts: message serialization, sentiment scoring and reports."""
