"""Library tests. All names, ids and values they generate are synthetic."""
