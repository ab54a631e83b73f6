"""Built-in vocabularies, one module per labour market."""
