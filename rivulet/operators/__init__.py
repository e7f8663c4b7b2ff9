"""DataFrame -> DataFrame operators; each works on batch and, where stateless, streaming input."""
