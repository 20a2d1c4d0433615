import sys

from banktremor.cli import main

sys.exit(main())
