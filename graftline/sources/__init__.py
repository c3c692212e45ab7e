"""File I/O for incoming deliveries and job output tables."""
