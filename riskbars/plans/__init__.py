"""End-to-end plans: the two marts, and the named jobs that run over a lake folder."""
