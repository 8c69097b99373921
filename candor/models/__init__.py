"""One-class SVM and topic models. Spark partitions the data into bounded blocks; NumPy processes each block."""
