"""Models trained on warehouse data: demand prediction, brand prediction and shop segmentation."""
