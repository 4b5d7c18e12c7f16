"""Model fitting on Spark: data passes aggregate QR factors, the Spark driver solves p x p systems."""
