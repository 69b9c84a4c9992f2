"""Context retrieval and question answering for chat, and passage search over documents."""
