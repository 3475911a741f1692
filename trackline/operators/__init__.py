"""DataFrame building blocks that keep work distributed and skew-safe at scale."""
