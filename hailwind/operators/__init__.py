"""Domain-agnostic DataFrame operators, independent of the ping, post and trip schemas."""
