"""ML models and iterative algorithms: cart abandonment, buyer segmentation, purchase probability and linked users."""
