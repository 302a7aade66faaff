"""Build and publish the four dashboard reports."""
