"""Training and evaluation of tree models that predict a visitor's country and income group."""
