"""The topic classifier: multinomial logistic regression on TF-IDF, built on ``pyspark.ml``."""
