"""Market basket analysis: baskets, co-purchased product pairs and analyses built on them."""
