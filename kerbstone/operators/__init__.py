"""DataFrame transformations that preserve monetary amounts and scores as exact decimals."""
