"""DataFrame transforms reused by several jobs."""
