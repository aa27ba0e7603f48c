"""Bot traffic volume and response time metrics."""
