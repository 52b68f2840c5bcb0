"""DataFrame -> DataFrame operators. Each works on every repository in one
pass; filtering to one repository is a ``where`` on the result."""
