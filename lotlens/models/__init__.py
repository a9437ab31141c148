"""Models for distributed training and inference."""
