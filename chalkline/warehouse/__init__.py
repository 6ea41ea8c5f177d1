"""The staging views, the star schema and the three standard reports."""
