"""Models trained on delivery data. Each model is trained, saved, and loaded for inference."""
