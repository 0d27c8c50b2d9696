"""Word frequencies of books and documents."""
