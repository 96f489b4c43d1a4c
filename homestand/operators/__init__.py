"""DataFrame-to-DataFrame transformations. They do not take paths or publish output."""
