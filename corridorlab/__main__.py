from corridorlab.cli import main

raise SystemExit(main())
